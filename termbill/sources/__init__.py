"""Readers of billing inputs and writers of billing outputs."""
