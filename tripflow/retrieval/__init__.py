"""Document retrieval over the knowledge base: tokens, embeddings, nearest articles, prompts."""
