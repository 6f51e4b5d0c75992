"""Readers, loaders and writers for the review site's exports."""
