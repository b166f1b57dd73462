"""Tests for the training-data operators. All texts, chats, personal data and credentials here are synthetic."""
