"""Readers for the input tables and raw file lists."""

from migrascope.sources.tables import checkpoint_root, load, read_file_list_text, read_payloads, scratch_dir

__all__ = ["checkpoint_root", "load", "read_file_list_text", "read_payloads", "scratch_dir"]
