"""Readers and writers for input tables, landing directories, CSV and PDF files, and stored layers."""
