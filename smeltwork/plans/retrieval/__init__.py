"""Retrieval for question answering: passage search, context preparation and relevance feedback."""
