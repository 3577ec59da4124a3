"""Reference SQL for the pitching jobs, for DuckDB over the input tables as views.

Each constant computes the same result as the job of the same name, written
independently in plain SQL (left joins of per-role aggregates), so tests can
compare the two engines.
"""

PLAYS_WITH_YEAR = """
select *, cast(substr(game_id, 4, 4) as integer) as year
from plays
where regexp_full_match(substr(game_id, 4, 4), '[0-9]{4}')
"""


def _seasons(all_roles: bool) -> str:
    runs = "m.er_c + coalesce(f.er, 0) + coalesce(s.er, 0) + coalesce(t.er, 0)"
    if all_roles:
        runs = (
            "case when f.pitcher_id is not null and s.pitcher_id is not null and t.pitcher_id is not null "
            "then m.er_c + f.er + s.er + t.er else 0 end"
        )
    return f"""
with p as ({PLAYS_WITH_YEAR}),
m as (
  select c_pitcher as pitcher_id, year, cast(sum(outs_on_play) as bigint) as outs,
         count(*) filter (where event = 14) as walks,
         count(*) filter (where event between 20 and 23) as hits,
         count(*) filter (where b_dest = 4) as er_c
  from p where c_pitcher is not null group by c_pitcher, year
),
f as (select f_pitcher as pitcher_id, year, count(*) filter (where f_dest = 4) as er
      from p where f_pitcher is not null group by f_pitcher, year),
s as (select s_pitcher as pitcher_id, year, count(*) filter (where s_dest = 4) as er
      from p where s_pitcher is not null group by s_pitcher, year),
t as (select t_pitcher as pitcher_id, year, count(*) filter (where t_dest = 4) as er
      from p where t_pitcher is not null group by t_pitcher, year),
r as (
  select m.pitcher_id, m.year, m.outs, m.walks, m.hits, cast({runs} as bigint) as earned_runs
  from m
  left join f on f.pitcher_id = m.pitcher_id and f.year = m.year
  left join s on s.pitcher_id = m.pitcher_id and s.year = m.year
  left join t on t.pitcher_id = m.pitcher_id and t.year = m.year
)
select r.pitcher_id, r.year, r.outs, r.walks, r.hits, r.earned_runs,
       pl."last" as last_name, pl."first" as first_name,
       case when regexp_full_match(substr(pl.debut, 7, 4), '[0-9]{{4}}')
            then cast(substr(pl.debut, 7, 4) as integer) end as debut_year,
       r.outs / 3.0::double as innings,
       case when r.outs <> 0 then 9.0::double * r.earned_runs / (r.outs / 3.0::double) end as era,
       case when r.outs <> 0 then (r.walks + r.hits) / (r.outs / 3.0::double) end as whip
from r left join players pl on pl.id = r.pitcher_id
"""


PITCHER_SEASONS = _seasons(all_roles=True)
PITCHER_SEASONS_SOUND_CREDIT = _seasons(all_roles=False)

PLAY_FLAGS = f"""
select year, c_pitcher, f_pitcher, s_pitcher, t_pitcher, outs_on_play,
       cast(event = 14 as integer) as walk,
       cast(event between 20 and 23 as integer) as hit,
       cast(b_dest = 4 as integer) as c_er, cast(f_dest = 4 as integer) as f_er,
       cast(s_dest = 4 as integer) as s_er, cast(t_dest = 4 as integer) as t_er
from ({PLAYS_WITH_YEAR})
"""

RUNS_BY_ROLE = f"""
with p as ({PLAYS_WITH_YEAR}),
u as (
  select c_pitcher as pitcher_id, year, 'batter' as role, b_dest as dest from p
  union all select f_pitcher, year, 'first', f_dest from p
  union all select s_pitcher, year, 'second', s_dest from p
  union all select t_pitcher, year, 'third', t_dest from p
)
select pitcher_id, year, role, count(*) as plays, count(*) filter (where dest = 4) as earned_runs
from u where pitcher_id is not null group by pitcher_id, year, role
"""

PITCHERS_MISSING_FROM_INDEX = """
select c_pitcher as pitcher_id, count(*) as n_plays,
       min(case when regexp_full_match(substr(game_id, 4, 4), '[0-9]{4}')
                then cast(substr(game_id, 4, 4) as integer) end) as first_year,
       max(case when regexp_full_match(substr(game_id, 4, 4), '[0-9]{4}')
                then cast(substr(game_id, 4, 4) as integer) end) as last_year
from plays
where c_pitcher is not null and c_pitcher not in (select id from players where id is not null)
group by c_pitcher
"""

PLAYS_QUALITY_REPORT = """
with c as (
  select count(*) as "rows",
    count(*) filter (where game_id is null or not regexp_full_match(substr(game_id, 4, 4), '[0-9]{4}')) as bad_game_id,
    count(*) filter (where event is null) as null_event,
    count(*) filter (where outs_on_play is null) as null_outs,
    count(*) filter (where c_pitcher is null) as null_c_pitcher,
    count(*) filter (where (f_dest > 0 and f_pitcher is null) or (s_dest > 0 and s_pitcher is null)
                        or (t_dest > 0 and t_pitcher is null)) as runner_without_pitcher,
    count(*) filter (where not exists (select 1 from players pl where pl.id = plays.c_pitcher)) as unknown_pitcher
  from plays
)
select 'rows' as "check", "rows" as n from c
union all select 'bad_game_id', bad_game_id from c
union all select 'null_event', null_event from c
union all select 'null_outs', null_outs from c
union all select 'null_c_pitcher', null_c_pitcher from c
union all select 'runner_without_pitcher', runner_without_pitcher from c
union all select 'unknown_pitcher', unknown_pitcher from c
"""

_PRIOR = "over (partition by pitcher_id order by year rows between unbounded preceding and 1 preceding)"
_CUM = "over (partition by pitcher_id order by year rows between unbounded preceding and current row)"

CAREER_BASELINES = f"""
select pitcher_id, year,
  cast(sum(coalesce(outs, 0)) {_CUM} as bigint) as cum_outs,
  cast(sum(earned_runs) {_CUM} as bigint) as cum_earned_runs,
  cast(sum(walks) {_CUM} as bigint) as cum_walks,
  cast(sum(hits) {_CUM} as bigint) as cum_hits
from ({PITCHER_SEASONS})
"""

DOWN_YEAR_LABELS = f"""
with s as ({PITCHER_SEASONS}),
w as (
  select *, row_number() over (partition by pitcher_id order by year) as tenure,
    cast(coalesce(sum(coalesce(outs, 0)) {_PRIOR}, 0) as bigint) as prior_outs,
    cast(coalesce(sum(earned_runs) {_PRIOR}, 0) as bigint) as prior_earned_runs,
    cast(coalesce(sum(walks + hits) {_PRIOR}, 0) as bigint) as prior_walks_hits
  from s
),
r as (
  select *,
    case when prior_outs <> 0 then 27.0::double * prior_earned_runs / prior_outs end as prior_era,
    case when prior_outs <> 0 then 3.0::double * prior_walks_hits / prior_outs end as prior_whip
  from w
)
select pitcher_id, year, cast(tenure as integer) as tenure, outs, era, whip,
  prior_outs, prior_earned_runs, prior_walks_hits, prior_era, prior_whip,
  era / nullif(prior_era, 0) as era_ratio,
  whip / nullif(prior_whip, 0) as whip_ratio,
  case when outs is null then null
       when outs < 135 or prior_outs < 135 then 'exclude'
       when earned_runs = 0 and prior_earned_runs = 0 then null
       when cast(earned_runs as hugeint) * prior_outs >= 2 * cast(prior_earned_runs as hugeint) * outs then 'Down Year'
       else 'Normal Year' end as era_label,
  case when outs is null then null
       when outs < 135 or prior_outs < 135 then 'exclude'
       when walks + hits = 0 and prior_walks_hits = 0 then null
       when 10 * cast(walks + hits as hugeint) * prior_outs >= 13 * cast(prior_walks_hits as hugeint) * outs
            then 'Down Year'
       else 'Normal Year' end as whip_label
from r
"""

_BY_METRIC = f"""
l as ({DOWN_YEAR_LABELS}),
u as (
  select pitcher_id, year, tenure, 'era' as metric, era_label as label, era as value from l
  union all select pitcher_id, year, tenure, 'whip', whip_label, whip from l
)
"""

DOWN_YEAR_COUNTS = f"""
with {_BY_METRIC}
select metric, label, count(*) as n from u group by metric, label
"""


def _by_tenure(zero_fill: bool) -> str:
    if zero_fill:
        return f"""
with {_BY_METRIC},
c as (
  select metric, tenure, count(*) filter (where label = 'Normal Year') as n_normal,
         count(*) filter (where label = 'Down Year') as n_down
  from u group by metric, tenure
)
select metric, tenure, n_normal, n_down,
       1000.0::double * n_down / (n_normal + n_down) as rate_x1000,
       sqrt(cast(n_normal + n_down as double)) as weight
from c where n_normal + n_down > 0
"""
    return f"""
with {_BY_METRIC},
nn as (select metric, tenure, count(*) as n_normal from u where label = 'Normal Year' group by metric, tenure),
nd as (select metric, tenure, count(*) as n_down from u where label = 'Down Year' group by metric, tenure)
select nn.metric, nn.tenure, nn.n_normal, nd.n_down,
       1000.0::double * nd.n_down / (nn.n_normal + nd.n_down) as rate_x1000,
       sqrt(cast(nn.n_normal + nd.n_down as double)) as weight
from nn left join nd on nd.metric = nn.metric and nd.tenure = nn.tenure
"""


DOWN_RATE_BY_TENURE = _by_tenure(zero_fill=False)
DOWN_RATE_BY_TENURE_ZERO_FILL = _by_tenure(zero_fill=True)

_FIRST_20 = f"""
t as ({DOWN_RATE_BY_TENURE}),
f as (select * from (select *, row_number() over (partition by metric order by tenure) as r from t) where r <= 20)
"""

DOWN_RATE_TREND = f"""
with {_FIRST_20},
v as (select metric, tenure as x, rate_x1000 as y, weight as w from f
      where rate_x1000 is not null and weight is not null and weight > 0),
m as (select metric, count(*) as n, sum(w * x) / sum(w) as mx, sum(w * y) / sum(w) as my from v group by metric),
c as (
  select m.metric, m.n, m.mx, m.my,
         sum(v.w * (v.x - m.mx) * (v.x - m.mx)) as sxx,
         sum(v.w * (v.x - m.mx) * (v.y - m.my)) as sxy,
         sum(v.w * (v.y - m.my) * (v.y - m.my)) as syy
  from m join v on v.metric = m.metric group by m.metric, m.n, m.mx, m.my
),
g as (select distinct metric from f)
select g.metric, coalesce(c.n, 0) as n,
       case when c.sxx <> 0 then c.my - (c.sxy / c.sxx) * c.mx end as intercept,
       case when c.sxx <> 0 then c.sxy / c.sxx end as slope,
       case when c.sxx <> 0 and c.syy <> 0 then c.sxy * c.sxy / (c.sxx * c.syy) end as r2
from g left join c on c.metric = g.metric
"""

DOWN_RATE_FITTED_VALUES = f"""
with {_FIRST_20}, fit as ({DOWN_RATE_TREND})
select f.metric, f.tenure, f.rate_x1000,
       case when fit.slope is not null then fit.intercept + fit.slope * f.tenure end as fitted
from f left join fit on fit.metric = f.metric
"""

TENURE_BUBBLE_SIZES = f"""
with {_FIRST_20}
select metric, tenure, rate_x1000, weight,
       0.2 * weight / nullif(max(weight) over (partition by metric), 0) as radius_in
from f
"""

DOWN_YEAR_FOLLOWUP = f"""
with {_BY_METRIC}
select a.metric, a.pitcher_id, a.year, a.value as down_value, b.value as next_value
from u a left join u b on b.metric = a.metric and b.pitcher_id = a.pitcher_id and b.year = a.year + 1
where a.label = 'Down Year'
"""

DOWN_YEAR_NEXT_SEASONS = f"""
with l as ({DOWN_YEAR_LABELS}),
d as (
  select pitcher_id, year, 'era' as metric from l where era_label = 'Down Year'
  union all select pitcher_id, year, 'whip' from l where whip_label = 'Down Year'
)
select d.metric, n.pitcher_id, n.year, n.tenure, n.era, n.whip, n.era_label, n.whip_label
from d join l n on n.pitcher_id = d.pitcher_id and n.year = d.year + 1
"""

EXPORT_FOLLOWUP_CSV = f"""
with fu as ({DOWN_YEAR_FOLLOWUP})
select row_number() over (order by pitcher_id collate "C", year) as row_num,
       year, pitcher_id, down_value as dy_era, next_value as p1_era
from fu where metric = 'era'
"""

INGEST_PLAYS = f"""
select game_id, year, c_pitcher, event, outs_on_play, b_dest, f_dest, s_dest, t_dest,
       f_pitcher, s_pitcher, t_pitcher
from ({PLAYS_WITH_YEAR})
"""

INGEST_PLAYERS = """
select id, "last", "first", debut,
       case when regexp_full_match(substr(debut, 7, 4), '[0-9]{4}') then cast(substr(debut, 7, 4) as integer) end
         as debut_year
from players
"""
