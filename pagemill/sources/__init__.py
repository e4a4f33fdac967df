"""Readers for tables, parameter sheets, record files and landing directories."""
