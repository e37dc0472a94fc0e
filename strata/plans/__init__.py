"""The card catalog's specs, Gold queries, audits, layer jobs and packaged queries."""
