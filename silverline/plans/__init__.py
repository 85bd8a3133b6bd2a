"""End-to-end jobs and reports built from the operators.

``silver`` holds the curation rules of each silver table as pure DataFrame
functions of the bronze feeds; the other modules compose them into the daily
jobs, snapshots, reports and models.
"""
