"""Booking detection from message text: keyword rules, an intent model and a conversion funnel."""
