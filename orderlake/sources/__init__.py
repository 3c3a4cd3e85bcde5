"""Readers and writers for external data: input tables, order files, shop exports, API pages and topics."""
