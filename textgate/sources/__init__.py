"""Readers for the gateway tables, plugin configuration and labelled check files."""
