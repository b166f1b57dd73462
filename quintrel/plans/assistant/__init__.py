"""Event log processing for a restaurant chat assistant: messages, forms, requests and dialogue checks."""
