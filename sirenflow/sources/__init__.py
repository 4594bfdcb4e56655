"""Readers for the warehouse tables and the landed API pages."""
