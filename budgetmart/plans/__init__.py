"""Whole jobs over a tables folder: layers, published outputs and staged runs."""
