"""Storage and loading logic for the warehouse layers and feature stores."""
