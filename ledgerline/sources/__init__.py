"""Readers: raw tables and landed API pages."""
