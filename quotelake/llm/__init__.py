"""Training-data operators over text documents and embedding vectors."""
