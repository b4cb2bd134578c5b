"""Structured Streaming jobs over landing directories. Each can restart without losing or duplicating output."""
