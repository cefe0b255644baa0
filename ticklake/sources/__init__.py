"""Readers for the landed tables and the event topic."""
