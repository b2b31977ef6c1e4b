"""Models fitted to listings, bookings and reviews."""
