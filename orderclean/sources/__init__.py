"""Readers and writers: typed tables, the SQL dump, the catalog and checked writes."""
