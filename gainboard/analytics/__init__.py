"""Historical analytics for organisers, captains and players, supplementing the published reports."""
