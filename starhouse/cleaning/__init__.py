"""Cleaning rules for shop data and quarantine storage for rejected rows."""
