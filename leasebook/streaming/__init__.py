"""Structured Streaming jobs over the payment and posting-request streams."""
