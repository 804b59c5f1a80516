"""Product analytics: a unified feed of user events and a profile for each user."""
