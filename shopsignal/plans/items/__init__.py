"""Hot items: streaming reports, stored rankings and derived analytics."""
