"""Readers, writers and keyed stores: tables, dimensions, snapshot files and exports, the price board."""
