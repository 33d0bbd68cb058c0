"""Report content, rendered pages and language bundles."""
