"""Predictive models trained on staged history: breach risk, conversion and weekly referrals."""
