"""Snapshots, and the catalog and history that are built from them."""
