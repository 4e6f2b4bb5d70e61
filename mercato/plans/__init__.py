"""Table jobs (silver, gold), reports, analytics and the end-to-end refresh."""
