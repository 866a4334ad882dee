"""Finance and operations reports, computed at payment grain where possible."""
