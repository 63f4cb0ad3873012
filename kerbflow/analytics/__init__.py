"""Fleet, road, incident and weather analytics, implemented as DataFrame transformations."""
