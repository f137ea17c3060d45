"""Subword tokenization: vectorized byte-pair encoding (BPE) and token counting."""
