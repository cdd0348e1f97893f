"""Column expressions for payloads, headers, text and time."""
