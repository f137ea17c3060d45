"""Unsupervised clustering jobs for the flower dataset."""
