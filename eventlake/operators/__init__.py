"""DataFrame -> DataFrame operators. Each works on batch and, where stateless or watermarked, streaming input."""
