"""``python -m vivarium <job> ...`` runs one of the jobs in ``vivarium.plans.jobs``."""

from vivarium.plans.jobs import main

if __name__ == "__main__":
    main()
