"""Accounting outputs: breakage net of refunds, and an append-only revenue journal."""
