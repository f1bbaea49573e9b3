"""Back-office document feeds: stop reports, session statistics and staff records."""
