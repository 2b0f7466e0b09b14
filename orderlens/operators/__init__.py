"""DataFrame-to-DataFrame operators: scope, documents, normalizers, merges, backlog, quality."""
