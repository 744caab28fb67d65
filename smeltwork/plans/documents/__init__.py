"""Document pipeline: extract pages from a directory of PDFs, chunk them and generate embeddings."""
