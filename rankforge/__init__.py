"""rankforge: team-match analytics and zero-sum player ratings on Spark.

Raw match logs become typed tables; each player's share in a win or a loss
is scored; match history is replayed into ratings per league; leaderboards,
streaks and per-position records are reported; and whole tables of lobbies
are split into their fairest teams.
"""
