"""Tokenization: encoding, decoding, token counting and compressed storage of token ids."""
