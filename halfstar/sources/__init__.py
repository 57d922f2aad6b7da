"""Readers and writers for typed tables, text and zip inputs, job outputs and scratch tables."""
