"""Readers for the shop exports and the raw landing layer."""
