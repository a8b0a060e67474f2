"""Configuration of the league and seasons covered by the league analysis."""

from dataclasses import dataclass


@dataclass(frozen=True)
class StudyConfig:
    """Scope of the league analysis. Defaults to the Spanish top league.

    Attributes:
        league_id: The league whose teams are compared.
        squad_seasons: Seasons used for win counts and rosters.
        goal_seasons: Seasons used for goal counts.
        require_both_sides: Exclude teams that won, or played, only at home or only away.
    """

    league_id: int = 21518
    squad_seasons: tuple[str, ...] = (
        "2011/2012",
        "2012/2013",
        "2014/2015",
        "2015/2016",
    )
    goal_seasons: tuple[str, ...] = ("2011/2012", "2012/2013", "2013/2014", "2014/2015")
    require_both_sides: bool = True

    @property
    def shared_seasons(self) -> tuple[str, ...]:
        """Seasons in both lists. A player is ever-present if they started in each of these."""
        return tuple(
            season for season in self.squad_seasons if season in self.goal_seasons
        )


DEFAULT_STUDY_CONFIG = StudyConfig()
