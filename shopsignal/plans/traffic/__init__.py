"""Access log analytics: hot URLs, late requests, top clients and site navigation."""
