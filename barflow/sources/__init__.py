"""Sources and sinks: declared schemas for the landed tables, the quote
payload decoder, and atomic table publishing."""
