SELECT leg_id, match_id, side, outcome, first_leg_id FROM settled_legs
