"""Operators for preparing text corpora: crawling archives, cleaning, de-duplication, scoring and tokens."""
