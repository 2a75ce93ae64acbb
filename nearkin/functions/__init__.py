"""Column expressions for tokenization, hashing, MinHash signatures, similarity scores and message parsing."""
