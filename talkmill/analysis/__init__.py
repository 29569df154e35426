"""Exact analyses of intents, users, conversations and prediction scores."""
