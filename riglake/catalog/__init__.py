"""Catalog of sessions and devices, built from the metadata files in the four storage layers."""
