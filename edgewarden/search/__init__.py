"""Search support for a store: index documents, term postings, queries and delivery."""
