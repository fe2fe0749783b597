"""Readers with declared schemas, workbook decoding and the forecast file sink."""
