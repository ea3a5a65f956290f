"""Readers for landed change logs, configuration tables and topics."""
