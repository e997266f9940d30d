"""Ride messages: encoding, decoding, exact event-time lateness, windows and stream jobs."""
