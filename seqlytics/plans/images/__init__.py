"""Preprocessing and classification of product photos."""
