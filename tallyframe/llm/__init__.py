"""Preparing text corpora for language-model training.

Quality rules, near-duplicate joins, line de-duplication, benchmark decontamination, source
mixing, sharding, license scans, token counts, archive files and language-model scores. Every
operator takes DataFrames; the functions of ``(spark, tables)`` apply it to a folder of tables.
"""
