"""Ad network hit log analyses: traffic extracts, audience segments and client reports."""
