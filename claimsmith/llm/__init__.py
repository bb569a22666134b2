"""Preparation of text corpora for language-model training.

Each module holds one operator over Spark DataFrames: tokenising, toxicity
scoring, web archives, main-text extraction, benchmark decontamination and
several kinds of duplicate removal.  ``jobs`` applies them to the tables of
a folder.  Nothing else in the library imports this package.
"""
