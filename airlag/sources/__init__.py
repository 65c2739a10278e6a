"""Readers and writers: raw report files, staged tables, reports and the input tables."""
