"""DataFrame-to-DataFrame operators of the ride-fare application."""
