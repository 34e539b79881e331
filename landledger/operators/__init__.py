"""DataFrame operators: contracts, histories, linkage, geocoding, incremental work and analytics."""
