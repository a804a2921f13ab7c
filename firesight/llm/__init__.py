"""Preparing text corpora for language-model training: cleaning, removing
repetition, scoring and encoding documents, pages and vectors as Spark jobs."""
