"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames of documents or conversations;
``queries`` applies them to whole tables with production settings.
"""
